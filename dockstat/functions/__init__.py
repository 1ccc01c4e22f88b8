"""Column helpers: utilization ratio, epoch and local-time conversion, UTF-8
decoding and the stable MD5 bucket."""

from .columns import (MAX_EPOCH_SECONDS, decode_utf8, epoch_to_timestamp, local_datetime,
                      md5_bucket, ratio, update_time_fields, utilization_rate,
                      valid_epoch_seconds, wallclock)

__all__ = ["MAX_EPOCH_SECONDS", "decode_utf8", "epoch_to_timestamp", "local_datetime",
           "md5_bucket", "ratio", "update_time_fields", "utilization_rate",
           "valid_epoch_seconds", "wallclock"]
