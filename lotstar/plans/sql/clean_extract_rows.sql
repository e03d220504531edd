SELECT * EXCLUDE (received_at, too_long) FROM $cleaned_extract
