"""Jobs that read, validate and write tables, with steps ordered so a failed run can be retried."""
