"""Workflow status vocabulary: normalisation, stages, transitions, permissions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The five canonical queue statuses, in workflow order.
STATUSES = ["New", "Investigating", "Mitigating", "Resolved", "Dismissed"]
UNRESOLVED = ["New", "Investigating", "Mitigating"]

# Operator shorthand accepted for a status (lower case).
STATUS_ALIASES = {
    "start": "New",
    "investigate": "Investigating", "check": "Investigating",
    "mitigate": "Mitigating", "fix": "Mitigating",
    "resolve": "Resolved", "done": "Resolved", "closed": "Resolved", "close": "Resolved",
    "dismiss": "Dismissed", "skip": "Dismissed",
}

# Workflow stage of each status, with its display order; anything else is Unknown (999).
STAGES = {"New": ("Start", 1), "Investigating": ("Check", 2), "Mitigating": ("Fix", 3),
          "Resolved": ("Done", 4), "Dismissed": ("Done", 4)}

# Moves an operator may make from each status (admins may make any move).
OPERATOR_MOVES = {
    "New": ["Investigating", "Dismissed"],
    "Investigating": ["Mitigating", "Resolved", "Dismissed"],
    "Mitigating": ["Investigating", "Resolved", "Dismissed"],
}

# One-click forward move of the quick-move button.
FORWARD_MOVE = {"New": "Investigating", "Investigating": "Mitigating", "Mitigating": "Resolved"}

# Roles and what they may do; other roles (and NULL) may do nothing.
ROLE_PERMISSIONS = {
    "admin": ["view", "update_queue", "manage_incidents", "manage_users"],
    "operator": ["view", "update_queue", "manage_incidents"],
    "viewer": ["view"],
}

# SLA threshold in hours per unresolved status.
SLA_HOURS = {"New": 4.0, "Investigating": 12.0, "Mitigating": 24.0}


def _map_literal(d: dict) -> Column:
    items = []
    for k, v in d.items():
        items += [F.lit(k), F.lit(v)]
    return F.create_map(*items)


def normalize_status(raw: Column) -> Column:
    """Trimmed exact name, else case-insensitive name, else lower-cased alias; else NULL."""
    t = F.regexp_replace(raw, r"^\s+|\s+$", "")
    lookup = {s.lower(): s for s in STATUSES}
    lookup.update(STATUS_ALIASES)
    return F.when(t.isin(STATUSES), t).otherwise(F.try_element_at(_map_literal(lookup), F.lower(t)))


def stage_of(status: Column) -> Column:
    return F.coalesce(F.try_element_at(_map_literal({k: v[0] for k, v in STAGES.items()}), status),
                      F.lit("Unknown"))


def stage_order_of(status: Column) -> Column:
    return F.coalesce(F.try_element_at(_map_literal({k: v[1] for k, v in STAGES.items()}), status),
                      F.lit(999))


def operator_moves(status: Column) -> Column:
    """Statuses an operator may move to from ``status`` (empty array when none)."""
    m = F.create_map(*[x for k, v in OPERATOR_MOVES.items()
                       for x in (F.lit(k), F.array(*[F.lit(s) for s in v]))])
    return F.coalesce(F.try_element_at(m, status), F.array().cast("array<string>"))


def forward_move(status: Column) -> Column:
    return F.try_element_at(_map_literal(FORWARD_MOVE), status)


def can_update_queue(role: Column) -> Column:
    """Exact role match: admin and operator may update the queue."""
    return F.coalesce(role.isin([r for r, p in ROLE_PERMISSIONS.items() if "update_queue" in p]),
                      F.lit(False))


def transition_allowed(current: Column, new: Column, role: Column) -> Column:
    """Same status, admin, or an allowed operator move."""
    return F.coalesce((new == current) | (role == "admin")
                      | F.array_contains(operator_moves(current), new), F.lit(False))
