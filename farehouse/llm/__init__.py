"""Text corpus preprocessing for language model training.

Operators take a DataFrame with a ``text`` column and return its rows with result columns added.
Other columns pass through, unless a result column of the same name overwrites them. The rest of
the library does not depend on this package.
"""
