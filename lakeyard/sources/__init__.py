"""Where data comes from and goes to: raw table schemas and readers, CSV
loads and exports, JDBC, and catalog tables and views."""
