"""Jobs that load raw files into typed tables and the nested loan table, and keep them updated."""
