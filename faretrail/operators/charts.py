"""Render all of a route's price curves as an overlay chart.

Spark rasterizes the curves onto a fixed-size grid and counts how many pass through each cell. Charts are
rendered from those counts alone, so their size is bounded regardless of the number of curves.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faretrail.algorithms.keys import null_safe_join
from faretrail.scratch import checkpoint
from faretrail.settings import HORIZON_DAYS

GRID_WIDTH, GRID_HEIGHT = 280, 160
OPACITY_LEVELS = 10
TICK_FRACTIONS = (0, 0.25, 0.5, 0.75, 1)
# A price is an outlier if it is above or below its route's median by more than this factor.
PRICE_SPAN = 4

_CHART_TEMPLATE = f"""<svg xmlns="http://www.w3.org/2000/svg" viewBox="-36 -31 {GRID_WIDTH + 46} {GRID_HEIGHT + 51}"
 font-family="sans-serif" font-size="5" fill="#444" style="background:white">
<text y="-22" font-size="6" font-weight="bold">Price development %s</text>
<text y="-14">%d offers for %d journeys, seen between %s and %s. Darker means more curves, up to %d.</text>
<text y="-7">Outlying offers, drawn at the edge: %d. All prices range from %.2f to %.2f.</text>
<text text-anchor="middle" transform="translate(-29 {GRID_HEIGHT // 2}) rotate(-90)">Price</text>
<text text-anchor="middle" x="{GRID_WIDTH // 2}" y="{GRID_HEIGHT + 16}">Days in advance</text>
%s
<g stroke="#1c5cab" shape-rendering="crispEdges">%s</g>
</svg>"""
_GRID_LINES_TEMPLATE = f"""<path d="M0 {{y}}H{GRID_WIDTH}M{{x}} 0V{GRID_HEIGHT}" stroke="#ddd" stroke-width="0.3"/>
<text text-anchor="end" x="-3" y="{{y}}" dy="2">%.2f</text>
<text text-anchor="middle" x="{{x}}" y="{GRID_HEIGHT + 8}">%.1f</text>"""
_LAYER_TEMPLATE = '<path opacity="%.1f" d="%s"><title>%d to %d curves</title></path>'


def compute_chart_axes(series: DataFrame) -> DataFrame:
    """Compute each route's lead-time and price ranges without outliers, and count the excluded `outliers`.

    A departure stored as 1970 or a tenfold fare would otherwise compress all valid curves into a corner.
    """
    points = series.selectExpr("route_id", "inline(points)")
    medians = (
        points.where("price > 0")
        .groupBy("route_id")
        .agg(F.percentile_approx("price", 0.5).alias("median"))
    )
    point_counts = points.groupBy("route_id", "days_in_advance", "price").count()
    masked_points = null_safe_join(
        point_counts, medians, ["route_id"], "left"
    ).selectExpr(
        "route_id",
        "count",
        f"IF(days_in_advance BETWEEN -1 AND {HORIZON_DAYS}, days_in_advance, NULL) AS days",
        f"IF(price * {PRICE_SPAN} < median OR price > median * {PRICE_SPAN}, NULL, price) AS price",
    )
    return masked_points.groupBy("route_id").agg(
        F.expr("coalesce(min(days), 0) AS min_days"),
        F.expr(f"coalesce(max(days), {HORIZON_DAYS}) AS max_days"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.expr("sum(IF(days IS NULL OR price IS NULL, count, 0)) AS outliers"),
    )


def rasterize_curves(series: DataFrame, axes: DataFrame) -> DataFrame:
    """Count the curves through each grid cell per route. Points outside the `axes` are clamped to the edge."""

    def scale_to_grid(offset: str, span: str, num_cells: int) -> str:
        fraction_expr = f"coalesce(try_divide({offset}, {span}), 0.5 + sign({offset}))"
        return f"int(rint(least(greatest({fraction_expr}, 0), 1) * {num_cells}))"

    def build_coordinate_exprs(endpoint: str) -> list[str]:
        x_expr = scale_to_grid(
            f"{endpoint}_days - min_days", "max_days - min_days", GRID_WIDTH
        )
        y_expr = scale_to_grid(
            f"max_price - {endpoint}_price", "max_price - min_price", GRID_HEIGHT
        )
        return [f"{x_expr} AS {endpoint}_x", f"{y_expr} AS {endpoint}_y"]

    # A segment excludes its last cell, where the next one starts; a curve's last point is a zero-length segment.
    segments_expr = """
        inline(zip_with(points, slice(points, 2, array_size(points)), (point, next) -> struct(
            point.days_in_advance AS from_days, coalesce(next, point).days_in_advance AS to_days,
            point.price AS from_price, coalesce(next, point).price AS to_price)))
    """
    segments = series.selectExpr("route_id", segments_expr)
    segments = segments.groupBy(*segments.columns).agg(F.count("*").alias("curves"))
    return (
        null_safe_join(segments, axes, ["route_id"])
        .selectExpr(
            "route_id",
            "curves",
            *build_coordinate_exprs("from"),
            *build_coordinate_exprs("to"),
        )
        .selectExpr("*", "greatest(abs(to_x - from_x), abs(to_y - from_y), 1) AS steps")
        .selectExpr("*", "explode(sequence(0, steps - 1)) AS step")
        .groupBy(
            "route_id",
            F.expr("int(rint(from_x + (to_x - from_x) * step / steps)) AS x"),
            F.expr("int(rint(from_y + (to_y - from_y) * step / steps)) AS y"),
        )
        .agg(F.sum("curves").alias("curves"))
    )


def _render_grid_lines(fraction: float) -> Column:
    return F.format_string(
        _GRID_LINES_TEMPLATE.format(
            x=fraction * GRID_WIDTH, y=(1 - fraction) * GRID_HEIGHT
        ),
        F.expr(f"min_price + (max_price - min_price) * {fraction}D"),
        F.expr(f"min_days + (max_days - min_days) * {fraction}D"),
    )


def _concat_sorted(fragments: Column) -> Column:
    return F.concat_ws("", F.sort_array(F.collect_list(fragments)))


def render_overlay_charts(series: DataFrame, stats: DataFrame) -> DataFrame:
    """Render one SVG chart per route in `stats`, with a legend and axes. Darker cells contain more curves."""
    axes = checkpoint(compute_chart_axes(series))
    shade_expr = f"ceil({OPACITY_LEVELS} * (ln(1 + curves) / ln(1 + max(curves) OVER (PARTITION BY route_id))))"
    layer = F.format_string(
        _LAYER_TEMPLATE, F.col("shade") / OPACITY_LEVELS, "strokes", "fewest", "most"
    )
    # A route has at most one row per grid cell, which bounds both the window partition and the collected lists.
    route_layers = (
        rasterize_curves(series, axes)
        .withColumn("shade", F.expr(shade_expr))
        .groupBy("route_id", "shade")
        .agg(
            _concat_sorted(F.expr("concat('M', x, ' ', y, 'h1')")).alias("strokes"),
            F.min("curves").alias("fewest"),
            F.max("curves").alias("most"),
        )
        .groupBy("route_id")
        .agg(_concat_sorted(layer).alias("layers"), F.max("most").alias("most"))
    )
    caption = F.expr(
        "replace(replace(replace(caption, '&', '&amp;'), '<', '&lt;'), '>', '&gt;')"
    )
    legend = [
        "offer_count",
        "journey_count",
        F.expr("string(first_date)"),
        F.expr("string(last_date)"),
        "most",
    ]
    grid = F.concat(*map(_render_grid_lines, TICK_FRACTIONS))
    svg = F.format_string(
        _CHART_TEMPLATE,
        caption,
        *legend,
        "outliers",
        "lowest",
        "highest",
        grid,
        "layers",
    )
    legend_stats = stats.withColumnsRenamed(
        {"min_price": "lowest", "max_price": "highest"}
    ).drop("min_days", "max_days")
    return (
        legend_stats.join(axes, "route_id")
        .join(route_layers, "route_id")
        .select("route_id", svg.alias("svg"))
    )
