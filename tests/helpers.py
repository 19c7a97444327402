"""Building extract lines for tests."""

from nearmark.layout import CURRENT, LEGACY


def make_line(layout=CURRENT, **fields) -> str:
    """A pipe-delimited line with the named fields set and the rest empty."""
    values = [""] * layout.n_fields
    for name, value in fields.items():
        values[layout.position(name)] = value
    return "|".join(values)


def legacy_line(**fields) -> str:
    return make_line(LEGACY, **fields)


def rows_of(df, sort=True):
    rows = [tuple(r) for r in df.collect()]
    return sorted(rows, key=repr) if sort else rows
