"""Series builders for the catalogue tests. Each series has unhealthy (``troubled``) and healthy (``calm``) values."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

from tests.build import sample

# Seconds between samples. Rates are not extrapolated, so a five-minute rate is 0.9 times the counter's true rate.
SCRAPE_INTERVAL = 30
SAME_AS_UNHEALTHY = "as when troubled"

# A constant, a function of elapsed seconds, or None for an absent series.
ValueSpec = float | Callable[[int], float] | None
Series = tuple[str, dict[str, str], ValueSpec, ValueSpec]


def gauge(
    metric: str,
    troubled: ValueSpec,
    calm: ValueSpec | str = SAME_AS_UNHEALTHY,
    /,
    **labels: str,
) -> list[Series]:
    return [(metric, labels, troubled, troubled if calm is SAME_AS_UNHEALTHY else calm)]


def line(intercept: float, slope: float) -> ValueSpec:
    return lambda seconds: intercept + slope * seconds


def cycle(*values: float) -> ValueSpec:
    return lambda seconds: values[seconds // SCRAPE_INTERVAL % len(values)]


def step_function(every: int) -> ValueSpec:
    return lambda seconds: seconds // every


def counter(
    metric: str,
    troubled: float,
    calm: float | str = SAME_AS_UNHEALTHY,
    /,
    **labels: str,
) -> list[Series]:
    """Build a counter series from its unhealthy and healthy per-second rates."""
    return gauge(
        metric,
        line(0, troubled),
        calm if calm is SAME_AS_UNHEALTHY else line(0, calm),
        **labels,
    )


def histogram(
    metric: str, troubled: float, calm: float, /, level: float = 0.99, **labels: str
) -> list[Series]:
    """Build a two-bucket histogram whose ``level`` quantile equals the given unhealthy or healthy value."""
    name, ramp = f"{metric}_bucket", line(0, 1)
    unhealthy = gauge(name, ramp, None, le=str(troubled / level), **labels)
    return (
        unhealthy
        + gauge(name, None, ramp, le=str(calm / level), **labels)
        + counter(name, 1, le="+Inf", **labels)
    )


def replicate_gauge(
    n: int, metric: str, spec: ValueSpec, label: str = "instance", /, **labels: str
) -> list[Series]:
    return [
        series
        for index in range(n)
        for series in gauge(metric, spec, **labels, **{label: str(index)})
    ]


def generate_samples(
    scenario: Iterable[Series], cluster: str, seconds: int, is_unhealthy: bool = True
) -> Iterator[dict]:
    for metric, labels, unhealthy_spec, healthy_spec in scenario:
        spec = unhealthy_spec if is_unhealthy else healthy_spec
        for elapsed in range(0, seconds, SCRAPE_INTERVAL) if spec is not None else ():
            yield sample(
                metric,
                elapsed,
                spec(elapsed) if callable(spec) else spec,
                cluster,
                **labels,
            )
