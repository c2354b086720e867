"""Operators that turn raw documents, pages and conversations into language-model training data.

Nothing else in the library depends on this package.
"""

from salesmart.session import register_module_by_value

register_module_by_value(__name__)
