"""SVG bar and line charts as column expressions, so executors render every collection's charts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    coalesce,
    concat,
    concat_ws,
    datediff,
    element_at,
    format_string,
    greatest,
    least,
    lit,
    regexp_replace,
    replace,
    transform,
    try_divide,
)

# Canvas size and plot area bounds, in pixels.
_WIDTH, _HEIGHT = 700, 500
_LEFT = 70
_TOP = 80
_PLOT_WIDTH = 540
_PLOT_HEIGHT = 300
_BOTTOM = _TOP + _PLOT_HEIGHT

_DEFAULT_COLOR = "#3b6fb6"
_XML_ESCAPES = {"&": "&amp;", "<": "&lt;", ">": "&gt;"}
_INVALID_XML_CHARS = r"[\x00-\x08\x0b\x0c\x0e-\x1f\x{fffe}\x{ffff}]"


def _text_element(
    x: Column | int, y: Column | int, content: Column, attributes: str
) -> Column:
    content = regexp_replace(content, _INVALID_XML_CHARS, " ")
    for character, escape in _XML_ESCAPES.items():
        content = replace(content, lit(character), lit(escape))
    return format_string(
        f'<g transform="translate(%.1f %.1f)"><text {attributes}>%s</text></g>',
        lit(x).cast("double"),
        lit(y).cast("double"),
        content,
    )


def _format_number(amount: Column) -> Column:
    return regexp_replace(format_string("%.2f", amount), r"\.00\z", "")


def _scale_y(amount: Column, low: Column, high: Column) -> Column:
    """Map an amount to its y coordinate on an axis that spans ``low``, ``high`` and zero."""
    low = least(low, lit(0.0))
    high = greatest(high, lit(0.0))
    return _BOTTOM - _PLOT_HEIGHT * coalesce(
        try_divide(amount - low, high - low), lit(0.0)
    )


def _svg_document(title: Column, baseline: Column, *parts: Column) -> Column:
    return concat_ws(
        "\n",
        lit(
            f'<svg xmlns="http://www.w3.org/2000/svg" width="{_WIDTH}" height="{_HEIGHT}"'
            ' font-family="sans-serif" font-size="11" fill="#222">'
        ),
        lit(f'<rect width="{_WIDTH}" height="{_HEIGHT}" fill="#fff"/>'),
        _text_element(_LEFT, 40, title, 'font-size="17"'),
        *parts,
        format_string(
            f'<path d="M{_LEFT} %.1f h{_PLOT_WIDTH}" stroke="#999"/>', baseline
        ),
        lit("</svg>\n"),
    )


def bar_chart(title: Column, bars: Column, low: Column, high: Column) -> Column:
    """Render ``bars`` left to right from structs of ``label``, ``amount`` and nullable ``color``.

    ``low`` and ``high`` are the minimum and maximum amounts.
    """
    step = _PLOT_WIDTH / greatest(array_size(bars), lit(5))
    baseline = _scale_y(lit(0.0), low, high)

    def render_bar(bar: Column, index: Column) -> Column:
        mid_x = _LEFT + step * (index + 0.5)
        end_y = _scale_y(bar["amount"], low, high)
        top_y = least(end_y, baseline)
        return concat(
            format_string(
                '<rect x="%.1f" y="%.1f" width="%.1f" height="%.1f" fill="%s"/>',
                mid_x - step * 0.3,
                top_y,
                step * 0.6,
                F.abs(end_y - baseline),
                coalesce(bar["color"], lit(_DEFAULT_COLOR)),
            ),
            _text_element(
                mid_x, top_y - 6, _format_number(bar["amount"]), 'text-anchor="middle"'
            ),
            _text_element(mid_x, _BOTTOM + 16, bar["label"], 'transform="rotate(35)"'),
        )

    return _svg_document(title, baseline, transform(bars, render_bar))


def line_chart(title: Column, points: Column, low: Column, high: Column) -> Column:
    """Render a line chart from ``points``: structs of ``day`` and ``amount``, sorted by day.

    ``low`` and ``high`` are the minimum and maximum amounts.
    """
    first, last = points[0], element_at(points, -1)
    step = _PLOT_WIDTH / greatest(datediff(last["day"], first["day"]), lit(1))
    baseline = _scale_y(lit(0.0), low, high)

    def to_coords(point: Column) -> tuple[Column, Column]:
        days_to_end = datediff(last["day"], point["day"])
        return _LEFT + _PLOT_WIDTH - step * days_to_end, _scale_y(
            point["amount"], low, high
        )

    vertices = transform(
        points, lambda point: format_string("%.1f,%.1f", *to_coords(point))
    )
    end_x, end_y = to_coords(last)
    return _svg_document(
        title,
        baseline,
        format_string(
            f'<polyline points="%s" fill="none" stroke="{_DEFAULT_COLOR}" stroke-width="2"/>',
            array_join(vertices, " "),
        ),
        format_string(
            f'<circle cx="%.1f" cy="%.1f" r="4" fill="{_DEFAULT_COLOR}"/>', end_x, end_y
        ),
        _text_element(
            end_x + 10, end_y + 4, _format_number(last["amount"]), 'text-anchor="start"'
        ),
        _text_element(
            _LEFT - 8,
            _scale_y(high, low, high) + 4,
            _format_number(high),
            'text-anchor="end"',
        ),
        _text_element(_LEFT - 8, baseline + 4, lit("0"), 'text-anchor="end"'),
        _text_element(
            to_coords(first)[0],
            _BOTTOM + 20,
            first["day"].cast("string"),
            'text-anchor="middle"',
        ),
        _text_element(
            end_x, _BOTTOM + 20, last["day"].cast("string"), 'text-anchor="middle"'
        ),
    )
