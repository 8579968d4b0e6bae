"""A small labelled table of personal data in forms that fixed patterns miss, beside look-alikes that are none.

All names and numbers are made up: ``#`` stands for a digit, ``N`` for a number
up to 255 and ``w`` for a word, each drawn anew for every row.
"""

from __future__ import annotations

import random
import re

FORMS = {
    "email": ["w @ w.w", "w.w @ w.w", "w@ w.w", "w @w.w", "w_w## @ w.w", "w (@) w.w", "w## @ w-w.w"],
    "ip": ["N . N . N . N", "N[.]N[.]N[.]N", "N(.)N(.)N(.)N", "N. N. N. N"],
    "card": ["####.####.####.####", "####/####/####/####", "####  ####  ####  ####", "####_####_####_####",
             "#### - #### - #### - ####", "####.######.#####"],
    "phone": ["(###) ###-####", "###-###-####", "### ### ####", "0### #######", "0##/########", "(0###) ######",
              "00## ### #######", "###.###.####"],
}
# Dates, times, amounts, versions, ranges, counts, book and order numbers, handles and prices.
OTHERS = ["####-##-##", "##.##.####", "##/##/####", "####-##-## ##:##", "####-##-## ##:##:##", "####-##-##T##:##:##", "##:##", "#,###.##",
          "$###,###,###", "###.###,##", "#.#.#", "v##.#", "##-##", "####-####", "####", "#", "######", "##########", "################",
          "###-#-##-######-#", "## ## ## ## ##", "N, N, N, N", "#. w #. w #. w", "##%", "## x ##", "@w", "@w##", "# @ #.##", "w #/#", "w-####-######",
          "#### w #### w ####", "(####)", "[##]", "####, ####, ####"]


def _word(rng: random.Random) -> str:
    return "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.choice([2, 3, 3, 4, 5, 6, 7, 8, 10])))


def _filled(form: str, rng: random.Random) -> str:
    draw = {"#": lambda: str(rng.randrange(10)), "N": lambda: str(rng.randrange(256)), "w": lambda: _word(rng)}
    return re.sub("[#Nw]", lambda m: draw[m.group()](), form)


def written_examples(rows: int = 1000, seed: int = 1) -> list[tuple[str, list[tuple[str, int, int]]]]:
    """(text, spans) rows, half of them with personal data, between words and marks that differ from row to row."""
    rng = random.Random(seed)
    out = []
    for k in range(rows):
        kind = rng.choice(list(FORMS)) if k % 2 else None
        form = _filled(rng.choice(FORMS[kind] if kind else OTHERS), rng)
        before = "".join(_word(rng) + rng.choice([" ", " ", " ", ", ", ": ", ". "]) for _ in range(rng.randrange(5)))
        after = rng.choice(["", ".", ",", ")", " "]) + "".join(" " + _word(rng) for _ in range(rng.randrange(5)))
        out.append((before + form + after, [(kind, len(before), len(before) + len(form))] if kind else []))
    return out
