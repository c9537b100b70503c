"""Operators that turn a raw corpus into training data. See README.md in this folder."""

from rosterlake.session import register_module_by_value

register_module_by_value(__name__)
