SELECT * EXCLUDE (fetched_at) FROM ${poll_items}
