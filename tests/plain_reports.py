"""The reports' rules restated over plain Python rows, for small exports.

Every function takes the exported lines as tuples and returns the report's
rows as a sorted list.  Money is kept in exact decimals.
"""

from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal
from itertools import pairwise
from statistics import median

CENT = Decimal("0.01")


class Export:
    def __init__(self, rows):
        self.kept = [r for r in rows if r[0] is not None and r[0][:1] != "C"]
        self.headers = {}
        for invoice, _, _, _, when, _, customer, _ in self.kept:
            if customer is not None:
                earliest, owner = self.headers.get(invoice, (when, customer))
                self.headers[invoice] = (min(earliest, when), max(owner, customer))
        # Valid lines: invoice, code, units, price in pence precision.
        self.lines = [
            (r[0], r[1], int(r[3]), Decimal(r[5]).quantize(CENT, ROUND_HALF_UP))
            for r in self.kept
            if r[6] is not None and r[1] is not None and int(r[3]) > 0 and Decimal(r[5]) > 0
        ]

    def month(self, invoice):
        when = datetime.fromisoformat(self.headers[invoice][0])
        return date(when.year, when.month, 1)

    def _usual(self, key, value):
        """The most frequent value of each key; the smallest wins a tie, null last."""
        counts = defaultdict(Counter)
        for row in self.kept:
            if row[key] is not None:
                counts[row[key]][row[value]] += 1
        return {k: min(c, key=lambda v: (-c[v], v is None, v or "")) for k, c in counts.items()}

    def build_products(self):
        return sorted(self._usual(1, 2).items())

    def build_customers(self):
        return sorted(self._usual(6, 7).items())

    def build_invoices(self):
        return sorted((i, datetime.fromisoformat(when), owner) for i, (when, owner) in self.headers.items())

    def build_invoice_lines(self):
        return sorted(self.lines)

    def invoice_size_distribution(self):
        groups = defaultdict(list)
        for invoice, *line in self.lines:
            groups[invoice].append(line)
        return sorted(
            (i, self.headers[i][1], len(x), len({c for c, _, _ in x}), sum(q for _, q, _ in x), sum(q * p for _, q, p in x))
            for i, x in groups.items()
        )

    def monthly_revenue(self):
        revenue = Counter()
        for invoice, _, units, price in self.lines:
            revenue[self.month(invoice)] += units * price
        return sorted(revenue.items())

    def product_monthly_units(self):
        groups = defaultdict(list)
        for invoice, code, units, price in self.lines:
            groups[code, self.month(invoice)].append((units, units * price))
        return sorted((*key, sum(u for u, _ in x), sum(m for _, m in x), len(x)) for key, x in groups.items())

    def country_revenue_trend(self):
        country, revenue = dict(self.build_customers()), defaultdict(Counter)
        for invoice, _, units, price in self.lines:
            revenue[country[self.headers[invoice][1]]][self.month(invoice)] += units * price
        rows = []
        for name, months in revenue.items():
            total = Decimal(0)
            for month in sorted(months):
                total += months[month]
                rows.append((name, month, months[month], total))
        return sorted(rows)

    def first_months(self):
        first = {}
        for invoice, (_, owner) in self.headers.items():
            first[owner] = min(first.get(owner, date.max), self.month(invoice))
        return first

    def cohort_sizes(self):
        return sorted(Counter(self.first_months().values()).items())

    def new_vs_returning_revenue(self):
        first, groups = self.first_months(), defaultdict(lambda: [Decimal(0), Decimal(0), set(), set()])
        for invoice, _, units, price in self.lines:
            owner, month = self.headers[invoice][1], self.month(invoice)
            returning = first[owner] != month
            groups[month][returning] += units * price
            groups[month][2 + returning].add(owner)
        return sorted((m, new, old, len(a), len(b)) for m, (new, old, a, b) in groups.items())

    def rfm_metrics(self):
        last, groups = max(when for when, _ in self.headers.values())[:10], defaultdict(list)
        for invoice, _, units, price in self.lines:
            groups[self.headers[invoice][1]].append((invoice, units * price))
        rows = []
        for owner, x in groups.items():
            latest = datetime.fromisoformat(max(self.headers[i][0] for i, _ in x))
            recency = (date.fromisoformat(last) - latest.date()).days + 1
            rows.append((owner, latest, len({i for i, _ in x}), sum(m for _, m in x), recency))
        return sorted(rows)

    def rfm_scores(self):
        metrics, scores = self.rfm_metrics(), defaultdict(list)
        for column in (4, 2, 3):
            size, larger = divmod(len(metrics), 5)
            tiles = [t for t in range(1, 6) for _ in range(size + (t <= larger))]
            for tile, row in zip(tiles, sorted(metrics, key=lambda r: (r[column], r[0])), strict=True):
                scores[row[0]].append(tile)
        return sorted((row[0], row[3], *scores[row[0]]) for row in metrics)

    def top_products(self):
        names, groups = dict(self.build_products()), defaultdict(lambda: [0, Decimal(0)])
        for _, code, units, price in self.lines:
            groups[code][0] += units
            groups[code][1] += units * price
        best = sorted(groups.items(), key=lambda x: (-x[1][1], x[0]))[:10]
        return sorted((code, names[code], *sums) for code, sums in best)

    def _merchandise(self):
        """Valid lines without administrative items."""
        items, names = {"POSTAGE", "Manual", "DOTCOM POSTAGE"}, dict(self.build_products())
        return [line for line in self.lines if line[1] not in items and names[line[1]] not in items]

    def _ratio(self, part, whole):
        return (Decimal(part) / Decimal(whole)).quantize(CENT, ROUND_HALF_UP)

    def product_abc_classes(self):
        revenue = Counter()
        for _, code, units, price in self._merchandise():
            revenue[code] += units * price
        rows, before, total = [], Decimal(0), sum(revenue.values())
        for rank, (code, amount) in enumerate(sorted(revenue.items(), key=lambda x: (-x[1], x[0])), start=1):
            label = "A" if before * 100 < total * 80 else "B" if before * 100 < total * 95 else "C"
            before += amount
            rows.append((code, amount, rank, self._ratio(100 * before, total), label))
        return sorted(rows)

    def products_bought_together(self):
        baskets = defaultdict(set)
        for invoice, code, _, _ in self._merchandise():
            baskets[invoice].add(code)
        single = Counter(code for basket in baskets.values() for code in basket)
        pairs = Counter((a, b) for basket in baskets.values() for a in basket for b in basket if a < b)
        return sorted(
            (a, b, n, n / single[a], n / single[b], n * len(baskets) / (single[a] * single[b]))
            for (a, b), n in pairs.items()
            if 1000 * n >= len(baskets)
        )

    def customer_return_curve(self):
        days = defaultdict(set)
        for when, owner in self.headers.values():
            days[owner].add(date.fromisoformat(when[:10]))
        latest, waits = max(day for x in days.values() for day in x), []
        for x in days.values():
            first, *more = sorted(x)
            waits.append((((more[0] if more else latest) - first).days, bool(more)))
        rows, still_away = [], 1.0
        for wait in sorted({wait for wait, came in waits if came}):
            at_risk, came = sum(w >= wait for w, _ in waits), sum(w == wait and c for w, c in waits)
            still_away *= 1 - came / at_risk
            rows.append((wait, at_risk, came, 1 - still_away))
        return rows

    def customer_reorder_cycles(self):
        today = date.fromisoformat(max(when for when, _ in self.headers.values())[:10]) + timedelta(1)
        groups = defaultdict(set)
        for invoice, code, _, _ in self._merchandise():
            when, owner = self.headers[invoice]
            groups[owner, code].add(date.fromisoformat(when[:10]))
        rows = []
        for key, x in groups.items():
            days = sorted(x)
            if len(days) >= 3:
                gap = float(median((b - a).days for a, b in pairwise(days)))
                rows.append((*key, len(days), gap, days[-1], (today - days[-1]).days - gap))
        return sorted(rows)

    def rfm_segmented_recent_best(self):
        rows = []
        metrics = {row[0]: row for row in self.rfm_metrics()}
        size, larger = divmod(len(metrics), 5)
        tiles = [t for t in range(1, 6) for _ in range(size + (t <= larger))]
        by_recency = sorted(metrics, key=lambda c: (-metrics[c][4], c))
        recency = dict(zip(by_recency, tiles, strict=True))
        for customer, spent, _, frequency, money in self.rfm_scores():
            rows.append((customer, spent, recency[customer], frequency, money, self._segment(recency[customer] + frequency + money)))
        return sorted(rows)

    def _segment(self, total):
        mean = Decimal(total) / 3
        names = ((Decimal("4.5"), "Top"), (Decimal("3.5"), "High Value"), (Decimal("2.5"), "Medium Value"), (Decimal("1.5"), "Low Value"))
        return next((name for least, name in names if mean >= least), "Lost") + " Customers"

    def _segments(self):
        return {row[0]: self._segment(sum(row[2:])) for row in self.rfm_scores()}

    def segment_country_mix(self):
        country, groups = dict(self.build_customers()), defaultdict(list)
        for row in self.rfm_scores():
            groups[country[row[0]], self._segment(sum(row[2:]))].append(row[1])
        return sorted((*key, len(x), sum(x)) for key, x in groups.items())

    def monthly_revenue_by_segment(self):
        segments, groups = self._segments(), defaultdict(lambda: [Decimal(0), set()])
        for invoice, _, units, price in self.lines:
            owner = self.headers[invoice][1]
            groups[self.month(invoice), segments[owner]][0] += units * price
            groups[self.month(invoice), segments[owner]][1].add(owner)
        return sorted((*key, revenue, len(owners)) for key, (revenue, owners) in groups.items())

    def top_products_by_segment(self):
        segments, names, groups = self._segments(), dict(self.build_products()), defaultdict(lambda: defaultdict(lambda: [0, Decimal(0)]))
        for invoice, code, units, price in self.lines:
            sums = groups[segments[self.headers[invoice][1]]][code]
            sums[0] += units
            sums[1] += units * price
        return sorted(
            (segment, rank, code, names[code], *sums)
            for segment, codes in groups.items()
            for rank, (code, sums) in enumerate(sorted(codes.items(), key=lambda x: (-x[1][1], x[0]))[:5], start=1)
        )

    def customer_profile(self):
        first, metrics, segments = self.first_months(), {row[0]: row[1:] for row in self.rfm_metrics()}, self._segments()
        return sorted((c, country, first.get(c), *metrics.get(c, (None,) * 4), segments.get(c)) for c, country in self.build_customers())
