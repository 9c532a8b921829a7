"""Named reports and ad hoc SQL queries over the sample table."""
