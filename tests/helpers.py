import math
from collections import Counter


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def multiset(rows):
    """Rows as a multiset of plain tuples, floats rounded."""
    return Counter(tuple(_norm(x) for x in r) for r in rows)
