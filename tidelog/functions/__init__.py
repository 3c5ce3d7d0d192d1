"""Column functions: word splitting, colour-line parsing, payload decoding and encoding."""

from tidelog.functions.balance import with_decoded_balance_change
from tidelog.functions.colour import colour_fields, parse_colour_line
from tidelog.functions.encode import balance_state_json, colour_balance_json, decimal_text, epoch_millis

__all__ = [
    "balance_state_json",
    "colour_balance_json",
    "colour_fields",
    "decimal_text",
    "epoch_millis",
    "parse_colour_line",
    "with_decoded_balance_change",
]
