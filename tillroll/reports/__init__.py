"""The eight standard reports, from raw CSV exports to sorted report files."""
