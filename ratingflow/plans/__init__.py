"""Jobs that read the tables of a data folder and run operators; SQL statements of their results sit beside them."""
