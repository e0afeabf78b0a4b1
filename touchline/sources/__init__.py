"""Reading the league tables, the page store, CSV staging files and catalog tables; JDBC publishing."""
