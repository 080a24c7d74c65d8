"""Text corpus preparation for training: filtering, deduplication, scoring, mixing and packing.

Each operator is a module of DataFrame functions; ``queries`` applies them to a directory of tables.
Nothing else in the library depends on this package.
"""

from starloom.shipping import register_module_by_value

register_module_by_value(__name__)
