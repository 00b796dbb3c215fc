"""Table scans, landed REST documents, graph facts, stored answers and sinks."""
