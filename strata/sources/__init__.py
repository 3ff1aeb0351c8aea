"""Where data enters and leaves the warehouse: feeds, tables, publishing."""
