"""Column functions for '/'-delimited path strings. No trimming, case folding or normalisation is applied."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from runledger.functions.text import fullmatch

_SAFE_NAME_PATTERN = "[a-z0-9][a-z0-9_-]{0,199}"


def join_path(parent: Column | str, child: Column | str) -> Column:
    """Join `parent` and `child` with '/'."""
    return F.concat(parent, F.lit("/"), child)


def resolve_path(path: Column, base: Column) -> Column:
    """Resolve a relative `path` against `base`. Paths that start with '/' or a scheme are unchanged."""
    return F.when(path.rlike(r"\A([a-z][a-z0-9]*:)?/"), path).otherwise(
        join_path(base, path)
    )


def first_segment(path: Column | str) -> Column:
    """Return the text before the first '/', or the whole path if it has none."""
    return F.substring_index(path, "/", 1)


def last_segments(path: Column | str, count: int = 1) -> Column:
    """Return the last `count` segments, or the whole path if it has fewer."""
    return F.substring_index(path, "/", -count)


def drop_last_segments(path: Column | str, count: int = 1) -> Column:
    """Remove the last `count` segments, returning '' if none remain."""
    return F.left(path, F.length(path) - F.length(last_segments(path, count)) - 1)


def path_depth(path: Column | str) -> Column:
    """Return the number of parent directories in a relative path."""
    return F.octet_length(path) - F.octet_length(F.replace(path, F.lit("/")))


def first_segments(path: Column | str, count: Column) -> Column:
    """Return the first `count` segments, or '' (the root) if `count` is 0."""
    return F.call_function("substring_index", path, F.lit("/"), count)


def matches_glob(path: Column, *globs: str) -> Column:
    """Check whether the whole path matches any glob. The only wildcard is '*', which does not match '/'."""
    patterns = (
        "[^/]*".join(re.escape(part) for part in glob.split("*")) for glob in globs
    )
    return fullmatch(path, "|".join(patterns))


def safe_folder_name(name: Column) -> Column:
    """Encode any string as a unique folder name that is safe on any file system.

    Short lower-case names are unchanged. Others become a readable slug, a '+' and a digest, which
    prevents nesting ('a/b'), path traversal ('..') and case collisions ('Baseline' and 'baseline').
    """
    hyphenated = F.regexp_replace(F.lower(name), "[^a-z0-9]+", "-")
    slug = F.btrim(hyphenated.substr(1, 64), F.lit("-"))
    digest = F.sha2(name, 256).substr(1, 32)
    return F.when(fullmatch(name, _SAFE_NAME_PATTERN), name).otherwise(
        F.concat_ws("+", slug, digest)
    )
