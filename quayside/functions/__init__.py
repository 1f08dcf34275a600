"""Column expressions: ZIP padding and masking, day formats, header names and tokens."""

from quayside.functions.dates import iso_day_path, stamp_ingest, us_day_path, utc_format
from quayside.functions.tokens import keyed_token, random_token
from quayside.functions.zip_codes import default_empty, is_blank, mask_suffix, pad_zip

__all__ = ["iso_day_path", "stamp_ingest", "us_day_path", "utc_format", "default_empty", "keyed_token",
           "random_token", "is_blank", "mask_suffix", "pad_zip"]
