"""Column expressions.  Every function takes and returns a ``Column`` and uses only
built-in Spark expressions, so it stays inside whole-stage code generation."""

from keelson.functions.text import strip, is_blank, clean_text, clean_text_legacy, cap_length
from keelson.functions.ids import canonical_id
from keelson.functions.coerce import to_number, to_date_strict, is_truthy_text, is_truthy_money

__all__ = [
    "strip", "is_blank", "clean_text", "clean_text_legacy", "cap_length", "canonical_id",
    "to_number", "to_date_strict", "is_truthy_text", "is_truthy_money",
    
]
