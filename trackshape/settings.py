"""Options of the reshaping job, with the defaults of the original deployment."""

from __future__ import annotations

from dataclasses import dataclass, field

# Raw reminder event names that all share the rule stored under "remind".
DEFAULT_ALIASES = {
    "seven_day_remind_back": "remind",
    "sub_seven_day_remind": "remind",
    "remind_message_sended": "remind",
}

# Type tags a rule entry may carry at the top level, and inside a nested rule.
TOP_LEVEL_TYPES = ("String", "Number", "Boolean", "Zone", "Date", "Array", "JSONARRAY", "REMINDTYPE")
NESTED_TYPES = ("String", "Number", "Boolean", "CHANGETYPE")
JSONARRAY_MODES = ("0", "1")

# Labels written by the CHANGETYPE conversion: increase, decrease.
CHANGE_UP = "增加"
CHANGE_DOWN = "减少"


@dataclass(frozen=True)
class ReshapeOptions:
    """Every constant of the reshaping, as a parameter.

    ``shift_hours`` is subtracted from client times (clients write local UTC+8
    wall-clock time as an epoch) and ``zone_hours`` is the zone the result is
    printed in and the value written by ``Zone`` targets.
    """

    name_field: str = "_eventname"
    aliases: dict = field(default_factory=lambda: dict(DEFAULT_ALIASES))
    top_marker: str = "#"
    track_type: str = "track"
    truncate_at: int = 2048
    truncate_to: int = 2000
    shift_hours: int = 8
    zone_hours: int = 8
    old_count_field: str = "old_cnt"
    new_count_field: str = "new_cnt"
    change_up: str = CHANGE_UP
    change_down: str = CHANGE_DOWN

    @property
    def shift_ms(self) -> int:
        return self.shift_hours * 3_600_000

    @property
    def zone_ms(self) -> int:
        return self.zone_hours * 3_600_000


DEFAULT_OPTIONS = ReshapeOptions()
