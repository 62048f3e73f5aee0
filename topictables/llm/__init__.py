"""Operators that prepare text corpora for language model training. The rest of the library does not depend on them."""

from topictables.plans.shipping import register_module_by_value

register_module_by_value(__name__)
