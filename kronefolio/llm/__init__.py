"""Operators that prepare a text corpus for training a language model. Nothing else in the library depends on them."""

from kronefolio.operators.shipping import register_pickle_by_value

register_pickle_by_value(__name__)
