"""The named jobs and their reference SQL, looked up from the library by name."""

from aerowx.plans import enrichment, feeds, live, reference_sql, reports, stations, traffic, traffic_sql

MODULES = (feeds, stations, enrichment, reports, live, traffic)
REFERENCES = {n: getattr(m, n) for m in (reference_sql, traffic_sql) for n in dir(m) if n.endswith("_SQL") and not n.startswith("_")}


def job(name):
    for m in MODULES:
        fn = getattr(m, name, None)
        if fn is not None and getattr(fn, "__module__", "") == m.__name__:
            return fn
    raise KeyError(name)


def reference(name):
    return REFERENCES[name.upper() + "_SQL"]


def names_with_reference():
    return sorted(n[:-4].lower() for n in REFERENCES)
