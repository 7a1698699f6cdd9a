"""Partner-agnostic DataFrame operators.

The operators assume skewed data: a single key, such as a broker's phone number, may account for a large share of all
rows. Groups are therefore reduced with aggregations, which combine on the map side, and joined back through
:func:`joins.lookup`, which lets Spark split a hot key. Window functions are used only where partition size is bounded.
"""
