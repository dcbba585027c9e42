"""DataFrame-to-DataFrame operators. Each one is a declarative plan of built-in
Spark operations, so Catalyst prunes, pushes down and picks the join strategy."""
