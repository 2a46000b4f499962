"""Mutable stored tables. Spark does all the data processing; these classes only track where the data is stored."""
