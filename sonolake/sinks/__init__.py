"""Writers for tables, plain files and the relational database."""
