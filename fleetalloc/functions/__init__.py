"""Column expressions: the form's integer parse, list labels and JSON text."""

from fleetalloc.functions.text import (
    envelope_json,
    json_string,
    parse_priority,
    priority_label,
    task_item_json,
)

__all__ = ["envelope_json", "json_string", "parse_priority", "priority_label", "task_item_json"]
