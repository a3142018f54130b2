"""Configuration for building edges from links and chains from edges."""

from dataclasses import dataclass

WGS84_CRS = 4326
# New York Long Island state plane, in US survey feet.
DEFAULT_LENGTH_CRS = 6539

# Turn angles and lengths are rounded to this many decimals so that floating-point noise cannot affect successor ranks.
TURN_DIGITS = 6
LENGTH_DIGITS = 4


@dataclass(frozen=True)
class ChainRules:
    """Rules for building chains. All of these settings affect the result."""

    # Direction codes that allow travel away from (forward) and towards (reverse) the reference node. B allows both.
    forward_codes: tuple[str, ...] = ("B", "F", "FWD", "1")
    reverse_codes: tuple[str, ...] = ("B", "T", "REV", "2")
    # Maximum turn in degrees between unnamed links, since only their bearing shows that they are the same street.
    turn_limit: float = 45.0
    # Prefer a successor of the same functional class over a straighter one of another class.
    prefer_same_class: bool = True
    # Emit a chain for every cycle that no chain reaches. If False, emit just one per street that has no other chain.
    all_cycles: bool = False


@dataclass(frozen=True)
class PartitionSizes:
    """Partitioning and skew thresholds. None of these settings affect the result."""

    # A street name with more links than this is split into zones instead of being processed by a single task.
    street_links: int = 250_000
    # Node ids within such a zone differ only in this many trailing digits.
    zone_digits: int = 4
    # A junction with more same-name links than this is searched by bearing sector instead of pairwise.
    hub_links: int = 512


DEFAULT_RULES = ChainRules()
DEFAULT_SIZES = PartitionSizes()
