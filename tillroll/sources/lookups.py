"""Built-in category and state lookup tables, so reports can run on a CSV export alone."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, map_from_arrays

# Postal codes of the 50 US states and the District of Columbia.
US_STATES = """
    AL AK AZ AR CA CO CT DE FL GA HI ID IL IN IA KS KY LA ME MD MA MI MN MS MO
    MT NE NV NH NJ NM NY NC ND OH OK OR PA RI SC SD TN TX UT VT VA WA WV WI WY DC
""".split()

# Short names of common ISO 18245 merchant category codes.
CATEGORIES = {
    "3780": "Network Services",
    "4111": "Transit",
    "4121": "Taxis/Limos",
    "4511": "Airlines",
    "4722": "Travel Agencies",
    "4784": "Tolls/Bridge Fees",
    "4814": "Telecom Services",
    "4829": "Money Transfer",
    "4899": "Cable/Satellite TV",
    "4900": "Utilities",
    "5211": "Lumber/Building",
    "5251": "Hardware Stores",
    "5300": "Wholesale Clubs",
    "5310": "Discount Stores",
    "5311": "Department Stores",
    "5411": "Supermarkets",
    "5499": "Misc Food Stores",
    "5533": "Auto Parts",
    "5541": "Service Stations",
    "5651": "Clothing",
    "5655": "Sports Apparel",
    "5661": "Shoe Stores",
    "5712": "Furniture",
    "5719": "Home Furnishing",
    "5722": "Appliances",
    "5732": "Electronics",
    "5733": "Music Stores",
    "5812": "Restaurants",
    "5813": "Bars/Pubs",
    "5814": "Fast Food",
    "5815": "Digital Media",
    "5816": "Digital Games",
    "5912": "Pharmacies",
    "5921": "Liquor Stores",
    "5941": "Sporting Goods",
    "5942": "Book Stores",
    "5947": "Gift Shops",
    "5977": "Cosmetics",
    "6300": "Insurance",
    "7011": "Hotels/Lodging",
    "7230": "Beauty Salons",
    "7538": "Auto Service",
    "7832": "Movie Theaters",
    "7995": "Gambling/Betting",
    "7996": "Amusement Parks",
    "8011": "Doctors",
    "8021": "Dentists",
    "8062": "Hospitals",
    "8099": "Medical Services",
    "8111": "Legal Services",
    "8931": "Accounting",
}


def builtin_categories(spark: SparkSession) -> DataFrame:
    """Return `CATEGORIES` as a DataFrame with `mcc` and `description` columns."""
    category_map = map_from_arrays(
        lit(list(CATEGORIES)), lit(list(CATEGORIES.values()))
    )
    return spark.tvf.explode(category_map).toDF("mcc", "description")


def builtin_states(spark: SparkSession) -> DataFrame:
    """Return `US_STATES` as a DataFrame with a `state_code` column."""
    return spark.tvf.explode(lit(US_STATES)).toDF("state_code")


BUILTIN_TABLES = {"mcc_dim": builtin_categories, "us_states": builtin_states}
