"""Schema-agnostic DataFrame transformations.

Operators that accept ``keys`` work within each group of key values, treating null as a regular
value. Without keys, the whole table is one group. Groups may be of any size.

Helper columns start with an underscore or add a suffix to a column name, as in ``bpm_limits`` and
``bpm_mean``; summaries also use ``field``, ``label``, ``readings`` and ``row_count``. If one of
these collides with an input column, Spark raises an ambiguous reference error.
"""
