"""Sources and sinks: sheet tables, export workbooks, catalog tables and JDBC targets."""
