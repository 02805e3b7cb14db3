"""The three date readers of file names, as column expressions.

They disagree on purpose and are kept apart:

* bucketing (:func:`filename_period`, :func:`month_bucket`) reads the stem and
  puts a file into a ``yyyy_MM`` folder; no calendar check, sane years only;
* validation (:func:`date_pattern`) proves a name carries a date, looking only
  at the first match of each pattern;
* business date (:func:`business_date`) takes the first calendar-valid date,
  by family and then left to right.

A name is cut once into parts: runs of digits, runs of letters and single other
characters. The readers then decide on lengths, neighbours and values of parts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from filegrain.functions.names import col, stem

# A folder that is only a year.
YEAR_FOLDER = r"^(19|20)[0-9]{2}\z"

MIN_SANE_YEAR = 2000

MONTH_NAMES = ("january", "february", "march", "april", "may", "june", "july",
               "august", "september", "october", "november", "december")
SHORT_MONTHS = tuple(name[:3] for name in MONTH_NAMES)

# How a whole digit run can spell a date, in the order tried.
RUN_LAYOUTS = ("yyyyMMdd", "MMddyyyy", "MMddyy")

# What proves a date, in the order tried: the lengths of digit runs, m for a short month name, M for a full
# one and separators. Shapes of digits alone must be a real date under one of the layouts.
NUMBER_SHAPES = (("8", ("yyyyMMdd", "MMddyyyy")), ("6", ("MMddyy",)), ("4-2-2", ("yyyyMMdd",)), ("4_2_2", ("yyyyMMdd",)),
                 ("4/2/2", ("yyyyMMdd",)), ("2-2-4", ("MMddyyyy",)), ("2/2/4", ("MMddyyyy",)), ("2.2.4", ("MMddyyyy",)),
                 ("2_2_4", ("MMddyyyy",)))
MONTH_SHAPES = ("m4", "M4", "m 4", "M 4", "4m2", "4M2", "m6", "M6", "2m4", "2M4", "m-2-4", "M-2-4", "4.m.2", "4_m_2")


def _int(c) -> Column:
    return c.try_cast("int")


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value worked out once, however often it is used."""
    return F.get(F.transform(F.array(value), use), 0)


def _field(run: Column, layout: str, letter: str) -> Column:
    """The year, month or day that a digit run spells under a layout; two-digit years mean 20yy."""
    value = _int(F.substring(run, layout.index(letter) + 1, layout.count(letter)))
    return value + 2000 if layout.count(letter) == 2 and letter == "y" else value


def _real_date(y: Column, m: Column, d: Column) -> Column:
    """The date of a year, month and day, or null if the calendar has none."""
    return F.when(y >= 1, F.try_to_date(F.format_string("%04d-%d-%d", y, m, d), "yyyy-M-d"))


def _run_date(run: Column, layout: str) -> Column:
    return _real_date(*[_field(run, layout, letter) for letter in "yMd"])


# ---------------------------------------------------------------- bucketing

def digit_runs(text) -> Column:
    return F.regexp_extract_all(col(text), F.lit("[0-9]+"), 0)


def runs_as(runs: Column, layout: str) -> Column:
    """The runs that spell a year 20yy, a month 1-12 and a day 1-31 under a layout, in text order."""
    def spells(run: Column) -> Column:
        return ((F.length(run) == len(layout)) & _field(run, layout, "y").between(2000, 2099)
                & _field(run, layout, "M").between(1, 12) & _field(run, layout, "d").between(1, 31))
    return F.filter(runs, spells)


def bucket_candidates(runs: Column) -> Column:
    """Year and month of all runs that spell a date, as structs (y, m), by layout and then in text order."""
    return F.concat(*[F.transform(runs_as(runs, layout), lambda run: F.struct(
        _field(run, layout, "y").alias("y"), _field(run, layout, "M").alias("m"))) for layout in RUN_LAYOUTS])


def filename_period_struct(name, max_year: int) -> Column:
    """First bucketing match of the stem with a sane year, as struct (y, m); null if none."""
    sane = F.filter(_let(digit_runs(stem(name)), bucket_candidates),
                    lambda c: (c["y"] >= MIN_SANE_YEAR) & (c["y"] <= max_year))
    return F.get(sane, 0)


def filename_period(name, max_year: int) -> Column:
    """``yyyy_MM`` named by the file name, or null."""
    p = filename_period_struct(name, max_year)
    return F.when(p.isNotNull(), F.format_string("%04d_%02d", p["y"], p["m"]))


def years_in(text) -> Column:
    """Every year a text names: those of its dates, and any run that is just a year 19xx or 20xx."""
    def years(runs: Column) -> Column:
        bare = F.filter(runs, lambda run: (F.length(run) == 4) & _int(run).between(1900, 2099))
        return F.concat(F.transform(bucket_candidates(runs), lambda c: c["y"]), F.transform(bare, _int))
    return _let(digit_runs(text), years)


def names_other_year(name, dir_segs, year: int) -> Column:
    """Whether the stem or any folder segment names a year other than ``year``."""
    in_stem = F.exists(years_in(stem(name)), lambda y: y != F.lit(year))
    in_dirs = F.exists(col(dir_segs),
                       lambda s: F.exists(years_in(s), lambda y: y != F.lit(year)))
    return in_stem | in_dirs


def month_bucket(name, dir_segs, mtime, *, year_from_modified: bool, min_year: int,
                 max_year: int) -> Column:
    """The ``yyyy_MM`` folder of a file.

    Modified mode: the write month, with the year forced to ``min_year`` when the
    name or a folder names another year. Filename mode: the name's period, else
    the write month.
    """
    written = F.date_format(col(mtime), "yyyy_MM")
    if year_from_modified:
        if min_year > 0:
            forced = F.format_string("%04d_%s", F.lit(min_year), F.date_format(col(mtime), "MM"))
            return F.when(names_other_year(name, dir_segs, min_year), forced).otherwise(written)
        return written
    return F.coalesce(filename_period(name, max_year), written)


def year_folder_values(dir_segs) -> Column:
    """Years of the folder segments that are only a year (trimmed), in folder order."""
    trimmed = F.transform(col(dir_segs), lambda s: F.trim(s))
    return F.transform(F.filter(trimmed, lambda s: s.rlike(YEAR_FOLDER)), lambda s: _int(s))


def file_year(name, dir_segs, mtime, *, year_from_modified: bool, max_year: int) -> Column:
    """The year used by the recency filter.

    Modified mode: the write year. Filename mode: the deepest sane year folder,
    else the year the name names, else the write year.
    """
    written = F.year(col(mtime))
    if year_from_modified:
        return written
    sane = F.filter(year_folder_values(dir_segs),
                    lambda y: (y >= MIN_SANE_YEAR) & (y <= max_year))
    deepest = F.get(sane, F.size(sane) - 1)
    deepest = F.when(F.size(sane) > 0, deepest)
    return F.coalesce(deepest, filename_period_struct(name, max_year)["y"], written)


# ---------------------------------------------------------------- validation

# Marks where a word starts and ends in an outline. Letters, digits and _ belong to words.
START, END = "<", ">"


def _outline(parts: Column) -> Column:
    """One character for each part of a name, as in the shapes, with the marks of word starts and ends.

    Runs of ten or more digits are 0, words that are no month w, and other separators !."""
    def kind(part: Column) -> Column:
        word = F.lower(part)
        other = F.when(part.isin("-", "/", "."), part).when(part.rlike(r"(?U)^\s$"), F.lit(" ")).otherwise(F.lit("!"))
        return (F.when(part.rlike("^[0-9]"), (F.least(F.length(part), F.lit(10)) % 10).cast("string"))
                .when(word.isin(*SHORT_MONTHS, "sept"), F.lit("m")).when(word.isin(*MONTH_NAMES), F.lit("M"))
                .when(part == "_", part).when(part.rlike(r"(?U)^\w"), F.lit("w"))
                .otherwise(F.concat(F.lit(END), other, F.lit(START))))
    return F.concat(F.lit(START), F.array_join(F.transform(parts, kind), ""), F.lit(END))


def _first_of(shape: str, name: Column) -> Column:
    """The first text of a shape in a name cut into ``parts`` with its ``outline``, or null."""
    marked = shape
    if len(shape) > 1:
        marked = START + "".join(f"{END}{c}{START}" if c in "-/. " else c for c in shape) + END
    at = F.instr(name["outline"], marked)
    before = F.length(F.translate(F.substr(name["outline"], F.lit(1), at - 1), START + END, ""))
    return F.when(at > 0, F.array_join(F.slice(name["parts"], before + 1, len(shape)), ""))


def date_pattern(name) -> Column:
    """The first counting date substring of a name, ignoring case; null if none.

    Only the first text of each shape is looked at. Digits alone may stand within a word, other shapes may not.
    """
    def find(cut: Column) -> Column:
        def real(shape: str, layouts: tuple[str, ...]) -> Column:
            text = _first_of(shape, cut)
            run = F.regexp_replace(text, "[^0-9]", "")
            return F.when(F.coalesce(*[_run_date(run, layout) for layout in layouts]).isNotNull(), text)
        return F.coalesce(*[real(*number) for number in NUMBER_SHAPES], *[_first_of(shape, cut) for shape in MONTH_SHAPES])

    parts = F.regexp_extract_all(col(name), F.lit(r"(?s)[0-9]+|\p{L}+|."), 0)
    cut = _let(parts, lambda p: F.struct(p.alias("parts"), _outline(p).alias("outline")))
    return F.when(col(name).rlike("[0-9]{2}"), _let(cut, find))


# ---------------------------------------------------------------- business date

def _year(digits: Column) -> Column:
    return F.when(F.length(digits) == 2, _int(digits) + 2000).otherwise(_int(digits))


def _month(word: Column) -> Column:
    """The number of a short month name, or null."""
    number = F.array_position(F.array(*[F.lit(m) for m in SHORT_MONTHS]), F.lower(word)).cast("int")
    return F.when(number > 0, number)


def _separated(w: Column) -> Column:
    """20yy, month and day in digits."""
    fits = ((F.length(w[0]) == 4) & w[0].startswith("20") & w[1].isin("-", "_", ".") & (F.length(w[2]) <= 2)
            & w[3].isin("-", "_", ".") & (F.length(w[4]) <= 2))
    return F.when(fits, _real_date(_int(w[0]), _int(w[2]), _int(w[4])))


def _day_month_year(w: Column) -> Column:
    """Day, short month name and a year of two or four digits."""
    between = ("-", "_", ".", " ")
    fits = (F.length(w[0]) <= 2) & w[1].isin(*between) & w[3].isin(*between) & F.length(w[4]).isin(2, 4)
    return F.when(fits, _real_date(_year(w[4]), _month(w[2]), _int(w[0])))


def _month_year(w: Column) -> Column:
    """The first day of a month named at the end of a word, then 20yy, or yy after a short name."""
    full = F.coalesce(*[F.when(F.lower(w[0]).endswith(m), F.lit(m[:3])) for m in MONTH_NAMES if len(m) > 3])
    century = w[2].startswith("20") & (F.length(w[2]) >= 4)
    year = F.when(century, F.substring(w[2], 1, 4)).when(full.isNull() & (F.length(w[2]) >= 2), F.substring(w[2], 1, 2))
    month = _month(F.coalesce(full, F.right(w[0], F.lit(3))))
    return F.when(w[1].isin("-", "_", " "), _real_date(_year(year), month, F.lit(1)))


def name_dates(name) -> Column:
    """Calendar-valid dates of a name, by family then left to right."""
    def dates(parts: Column) -> Column:
        runs = F.filter(parts, lambda part: part.rlike("^[0-9]"))
        whole = [F.transform(runs_as(runs, layout), lambda run: _run_date(run, layout))
                 for layout in RUN_LAYOUTS]
        # Each part with the four after it.
        near = F.transform(parts, lambda _, i: F.transform(F.sequence(i, i + 4), lambda j: F.get(parts, j)))

        def families(windows: Column) -> Column:
            def each(read):
                return F.transform(windows, lambda w: read([F.get(w, k) for k in range(5)]))
            return F.concat(whole[0], each(_separated), *whole[1:], each(_day_month_year), each(_month_year))
        return _let(near, families)

    parts = F.regexp_extract_all(col(name), F.lit("(?s)[0-9]+|[A-Za-z]+|."), 0)
    return F.filter(_let(parts, dates), lambda d: d.isNotNull())


def name_business_date(name) -> Column:
    """First calendar-valid date named in a file name, or null."""
    return F.get(name_dates(name), 0)


def business_date(name, fallback_ts) -> Column:
    """The name's business date, else the UTC date of the fallback time."""
    return F.coalesce(name_business_date(name), F.to_date(col(fallback_ts)))
