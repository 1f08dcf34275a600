"""End-to-end jobs over the landing tables, and the queries built on them."""
