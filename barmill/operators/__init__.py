"""DataFrame operators for keys, versioning and data quality, plus shared skew-resistant helpers."""
