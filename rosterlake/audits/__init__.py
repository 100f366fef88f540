"""Data quality audits for records that are dropped, changed or implausible from source to gold."""
