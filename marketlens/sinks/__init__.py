"""Writers for topic tables, result messages, reject tables and the index."""
