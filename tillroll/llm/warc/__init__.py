"""Read and write web archives (WARC 1.1) with one gzip member per record."""
