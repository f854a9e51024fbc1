"""Product labels and exposure columns used in the extract."""

# Product names, and the channel of every linear row.
LINEAR = "LINEAR"
STREAMING_TV = "STREAMING_TV"
LINEAR_CHANNEL = "CLASSIC"

# Exposure columns shared by both products, in extract schema order.
EXPOSURE_COLUMNS = (
    "campaign",
    "product",
    "channel",
    "client_name",
    "client_id",
    "geography",
    "bgid",
    "station",
    "spot_id",
    "spot_name",
    "spot_length",
    "spot_start_ts_utc",
    "spot_local_utc_offset",
    "viewership_start_ts_utc",
)
