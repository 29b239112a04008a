"""Writers: lake files and tables, databases, search bulk files, topics and landed objects."""
