"""Writers: the users table, JDBC appends, JSON results and quarantines."""
