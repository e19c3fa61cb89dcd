"""Check SQL (DuckDB dialect) for the ingredient jobs, used to check them."""

from __future__ import annotations

from platewise.operators.cleaning_sql import (
    CLEAN_LINES_CTE,
    CLEAN_RECORDS_CTE,
    DELIVERED_CTE,
    id_list,
    id_texts,
)

# Standard toppings of each pizza type by ascending id.
STANDARD_INGREDIENTS = f"""WITH ids AS (
    SELECT n.pizza_name, UNNEST({id_list('r.toppings')}) AS topping_id
    FROM pizza_recipes r JOIN pizza_names n ON r.pizza_id = n.pizza_id)
SELECT i.pizza_name, string_agg(t.topping_name, ', ' ORDER BY t.topping_id) AS ingredients
FROM ids i JOIN pizza_toppings t ON i.topping_id = t.topping_id
GROUP BY i.pizza_name"""


def _top(column: str) -> str:
    return f"""WITH {CLEAN_LINES_CTE},
ids AS (SELECT UNNEST({id_list(column)}) AS topping_id FROM clean_lines)
SELECT t.topping_name, COUNT(*) AS count
FROM ids i JOIN pizza_toppings t ON i.topping_id = t.topping_id
GROUP BY t.topping_name ORDER BY count DESC, t.topping_name LIMIT 1"""


# The topping most often added.
TOP_EXTRAS = _top("extras")

# The topping most often removed.
TOP_EXCLUSIONS = _top("exclusions")

# Pizzas numbered within their order, change lists split into id texts.
ORDER_LINE_ARRAYS = f"""WITH {CLEAN_LINES_CTE}
SELECT order_id,
       ROW_NUMBER() OVER (PARTITION BY order_id
                          ORDER BY pizza_id NULLS LAST, exclusions NULLS LAST, extras NULLS LAST)
           AS pizza_number_in_order,
       {id_texts('exclusions')} AS exclusions,
       {id_texts('extras')} AS extras
FROM clean_lines"""

# The draft label with bare markers.
ORDER_LINE_LABELS = f"""WITH {CLEAN_LINES_CTE}
SELECT l.order_id,
       concat(n.pizza_name,
              CASE WHEN l.exclusions IS NOT NULL THEN ' - Exclude ' ELSE '' END,
              CASE WHEN l.extras IS NOT NULL THEN ' - Extra ' ELSE '' END) AS order_item
FROM clean_lines l JOIN pizza_names n ON l.pizza_id = n.pizza_id"""


def _names(column: str) -> str:
    return f"""COALESCE((SELECT string_agg(t.topping_name, ', ' ORDER BY u.id)
                  FROM (SELECT UNNEST({id_list(column)}) AS id) u
                  JOIN pizza_toppings t ON t.topping_id = u.id), '')"""


# Labels naming the removed and added toppings.
ORDER_LINE_LABELS_CORRECTED = f"""WITH {CLEAN_LINES_CTE}
SELECT l.order_id,
       concat(n.pizza_name,
              CASE WHEN l.exclusions IS NOT NULL THEN ' - Exclude ' || {_names('l.exclusions')} ELSE '' END,
              CASE WHEN l.extras IS NOT NULL THEN ' - Extra ' || {_names('l.extras')} ELSE '' END)
           AS order_item
FROM clean_lines l JOIN pizza_names n ON l.pizza_id = n.pizza_id"""

# Ingredients of each ordered pizza in name order, '2x' for doubled toppings.
ORDER_LINE_INGREDIENTS = f"""WITH {CLEAN_LINES_CTE},
numbered AS (
    SELECT l.*, r.toppings,
           ROW_NUMBER() OVER (PARTITION BY l.order_id
                              ORDER BY l.pizza_id NULLS LAST, l.exclusions NULLS LAST,
                                       l.extras NULLS LAST) AS pizza_number_in_order
    FROM clean_lines l LEFT JOIN pizza_recipes r ON l.pizza_id = r.pizza_id),
uses AS (
    SELECT order_id, pizza_number_in_order, UNNEST({id_list('toppings')}) AS id, 'recipe' AS src
    FROM numbered
    UNION ALL SELECT order_id, pizza_number_in_order, UNNEST({id_list('exclusions')}), 'exclude'
    FROM numbered
    UNION ALL SELECT order_id, pizza_number_in_order, UNNEST({id_list('extras')}), 'extra'
    FROM numbered),
per_id AS (
    SELECT order_id, pizza_number_in_order, id,
           greatest(COUNT(*) FILTER (WHERE src = 'recipe')
                    - COUNT(*) FILTER (WHERE src = 'exclude'), 0)
           + COUNT(*) FILTER (WHERE src = 'extra') AS uses
    FROM uses GROUP BY order_id, pizza_number_in_order, id),
items AS (
    SELECT p.order_id, p.pizza_number_in_order, t.topping_name,
           CASE WHEN p.uses > 1 THEN CAST(p.uses AS VARCHAR) || 'x' || t.topping_name
                ELSE t.topping_name END AS item
    FROM per_id p JOIN pizza_toppings t ON t.topping_id = p.id WHERE p.uses > 0),
texts AS (
    SELECT order_id, pizza_number_in_order,
           string_agg(item, ', ' ORDER BY topping_name, item) AS ingredients
    FROM items GROUP BY order_id, pizza_number_in_order)
SELECT n.order_id, CAST(n.pizza_number_in_order AS BIGINT) AS pizza_number_in_order,
       pn.pizza_name, COALESCE(x.ingredients, '') AS ingredients
FROM numbered n
LEFT JOIN pizza_names pn ON n.pizza_id = pn.pizza_id
LEFT JOIN texts x ON x.order_id = n.order_id AND x.pizza_number_in_order = n.pizza_number_in_order"""


def _sorted_ids(column: str) -> str:
    """SQL for the ids of a change list in ascending order as text, '' if none."""
    return f"COALESCE(array_to_string(list_sort({id_list(column)}), ', '), '')"


# Custom pizzas with a thousandth of the changed lines or more.
POPULAR_CUSTOM_PIZZAS = f"""WITH {CLEAN_LINES_CTE},
changed AS (
    SELECT pizza_id, {_sorted_ids('exclusions')} AS removed, {_sorted_ids('extras')} AS added FROM clean_lines)
SELECT pizza_id, removed AS exclusions, added AS extras, COUNT(*) AS lines_estimate
FROM changed WHERE removed <> '' OR added <> '' GROUP BY ALL
HAVING COUNT(*) * 1000 >= (SELECT COUNT(*) FROM changed WHERE removed <> '' OR added <> '')"""
