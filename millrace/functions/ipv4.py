"""Column expressions for IPv4 addresses and CIDR ranges represented as integers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ADDRESS_BITS = 32

_OCTET_SHIFTS = (24, 16, 8, 0)
_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_DOTTED = rf"{_OCTET}(?:\.{_OCTET}){{3}}"
_ADDRESS = rf"\A{_DOTTED}\z"
_CIDR = rf"\A{_DOTTED}/(?:3[0-2]|[12]?\d)\z"


def _dotted_to_number(dotted: Column) -> Column:
    octets = (
        F.substring_index(F.substring_index(dotted, ".", position), ".", -1)
        for position in (1, 2, 3, 4)
    )
    return sum(
        F.shiftleft(octet.try_cast("long"), shift)
        for octet, shift in zip(octets, _OCTET_SHIFTS)
    )


def parse_address(text: Column) -> Column:
    """Parse a dotted-decimal address to an integer; null if malformed, including leading zeros or whitespace."""
    return F.when(text.rlike(_ADDRESS), _dotted_to_number(text))


def format_address(address: Column) -> Column:
    """Format an integer address as dotted decimal, preserving nulls."""
    lookup = F.expr("CAST(sequence(0, 255) AS array<string>)")
    octets = (
        F.get(lookup, F.shiftright(address, shift).bitwiseAND(255).cast("int"))
        for shift in _OCTET_SHIFTS
    )
    return F.when(address.isNotNull(), F.concat_ws(".", *octets))


def parse_cidr(text: Column) -> Column:
    """Parse ``a.b.c.d/p`` into a struct of ``network`` and ``prefix``; null if malformed or any host bit is set."""
    network = _dotted_to_number(F.substring_index(text, "/", 1))
    prefix = F.substring_index(text, "/", -1).try_cast("int")
    is_valid = text.rlike(_CIDR) & (network == network_address(network, prefix))
    return F.when(is_valid, F.struct(network.alias("network"), prefix.alias("prefix")))


def range_size(prefix: Column) -> Column:
    """Return the number of addresses in a range with the given prefix length."""
    return F.call_function("shiftleft", F.lit(1).cast("long"), ADDRESS_BITS - prefix)


def network_address(address: Column, prefix: Column) -> Column:
    """Return the network address of ``address`` for the given prefix length."""
    return address.bitwiseAND(-range_size(prefix))


def reserved_per_end(prefix: Column) -> Column:
    """Return 1 if the range reserves network and broadcast addresses, or 0 for /31 and /32, which do not."""
    return (prefix < ADDRESS_BITS - 1).cast("long")


def usable_hosts(prefix: Column) -> Column:
    return range_size(prefix) - 2 * reserved_per_end(prefix)
