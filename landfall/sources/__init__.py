"""Topics and landed tables: where messages and rows come from and go to."""
