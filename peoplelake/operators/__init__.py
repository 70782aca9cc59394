"""Table operators that work on any DataFrame: keys, rules, joins, merges, graphs."""
