"""End-to-end jobs over folders of tables, one function per result."""
