"""npm's version ranges as intervals over a sortable key of semantic versions."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

_NUMBER = "(?:0|[1-9][0-9]{0,15})"
_IDENTIFIER = rf"(?:{_NUMBER}|[0-9]*[A-Za-z-][0-9A-Za-z-]*)"
_PRERELEASE = rf"{_IDENTIFIER}(?:\.{_IDENTIFIER})*"
_VERSION = rf"^v?({_NUMBER})\.({_NUMBER})\.({_NUMBER})(?:-({_PRERELEASE}))?(?:\+[0-9A-Za-z.-]+)?\z"

#: One interval of a range. ``prereleases`` holds the key prefixes (major, minor, patch) of the
#: versions whose pre-releases the range allows. Open ends leave the bound itself out.
INTERVALS = "array<struct<low:string,low_open:boolean,high:string,high_open:boolean,prereleases:array<string>>>"


def release_key(version: Column) -> Column:
    """Major, minor and patch as sortable text; null if ``version`` is no semantic version."""
    parts = F.concat(*(F.lpad(F.regexp_extract(version, _VERSION, i), 16, "0") for i in (1, 2, 3)))
    return F.when(version.rlike(_VERSION), parts)


def semver_key(version: Column) -> Column:
    """Text that sorts like the precedence of semantic versions; build metadata doesn't count.

    A release ends in '~', which sorts behind all pre-releases. Of these, numbers sort by value
    and before words, and the one with more parts comes last if all others are equal.
    """
    pre = F.regexp_extract(version, _VERSION, 4)
    part = F.transform(F.split(pre, r"\."), lambda p: F.concat(F.when(p.rlike("^[0-9]+$"), F.concat(F.lit("0"), F.lpad(p, 16, "0"))).otherwise(F.concat(F.lit("1"), p)), F.lit("!")))
    return F.concat(release_key(version), F.when(pre == "", "~").otherwise(F.array_join(part, "")))


def npm_intervals(spec: Column) -> Column:
    """The intervals that an npm version range allows, one for each part between '||'.

    Null for anything that is no range: tags, aliases, files and addresses.
    """

    # all in one function, so that its code travels with the task
    def parse(specs: pd.Series) -> pd.Series:
        import re

        part = rf"({_number}|[xX*])"
        partial = rf"[v=]*{part}(?:\.{part}(?:\.{part}(?:-({_prerelease}))?(?:\+[0-9A-Za-z.-]+)?)?)?"
        operator = r"\^|~>?|[<>]=?|="
        comparator = re.compile(rf"({operator})?{partial}")
        hyphen = re.compile(r"(\S+)\s+-\s+(\S+)")
        top = "~"  # sorts behind every key

        def key(numbers, pre=None):
            parts = "".join(f"{'0' + p.zfill(16) if p.isdigit() else '1' + p}!" for p in pre.split(".")) if pre else "~"
            return "".join(f"{n:016d}" for n in numbers) + parts

        def bounds(op, given, pre):
            """Lowest and highest key, each with whether it is left out."""
            known = [int(n) for n in given[: next((i for i, n in enumerate(given) if n is None or n in "xX*"), 3)]]
            if not known:
                return (("", True), ("", True)) if op in ("<", ">") else (("", False), (top, True))
            n, exact = len(known), len(known) == 3
            floor = known + [0] * (3 - n)

            def below(i):
                """Under all pre-releases of the version with part ``i`` raised by one."""
                return key([*floor[:i], floor[i] + 1, *[0] * (2 - i)], "0"), True

            low, high = (key(floor, pre if exact else None), False), (top, True)
            if op == "^":
                return low, below(next((i for i, v in enumerate(known) if v), n - 1))
            if op in ("~", "~>"):
                return low, below(min(n, 2) - 1)
            if op == ">=":
                return low, high
            if op == ">":
                return ((low[0], True) if exact else (key([*floor[: n - 1], floor[n - 1] + 1, *[0] * (3 - n)]), False)), high
            if op == "<":
                return ("", False), (low[0] if exact else key(floor, "0"), True)
            if op == "<=":
                return ("", False), (low if exact else below(n - 1))
            return low, (low if exact else below(n - 1))

        def interval(text):
            if found := hyphen.fullmatch(text):
                text = f">={found[1]} <={found[2]}"
            low, high, allowed = ("", False), (top, True), []
            for word in re.sub(rf"({operator})\s+", r"\1", text).split() or ["*"]:
                found = comparator.fullmatch(word)
                if not found:
                    return None
                op, *given, pre = found.groups()
                least, most = bounds(op, given, pre)
                low, high = max(low, least), min(high, most, key=lambda b: (b[0], not b[1]))
                if pre:
                    allowed.append("".join(f"{int(n):016d}" for n in given))
            return {"low": low[0], "low_open": low[1], "high": high[0], "high_open": high[1], "prereleases": sorted(set(allowed))}

        def intervals(spec):
            if spec is None:
                return None
            found = [interval(part.strip()) for part in spec.split("||")]
            return None if None in found else found

        return pd.Series([intervals(s) for s in specs], dtype=object)

    _number, _prerelease = _NUMBER, _PRERELEASE
    return F.pandas_udf(parse, INTERVALS)(spec)
