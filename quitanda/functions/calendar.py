"""Calendar labels in Brazilian Portuguese, built from native expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Weekday names, Monday to Sunday, as printed in the day labels.
WEEKDAYS_PT = ["Segunda-feira", "Terça-feira", "Quarta-feira", "Quinta-feira", "Sexta-feira",
               "Sábado", "Domingo"]
# Month names, January to December, as printed in the day labels.
MONTHS_PT = ["Janeiro", "Fevereiro", "Março", "Abril", "Maio", "Junho", "Julho", "Agosto",
             "Setembro", "Outubro", "Novembro", "Dezembro"]


# Weekday and month names for English labels, Monday to Sunday and January to December.
WEEKDAYS_EN = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]
MONTHS_EN = ["January", "February", "March", "April", "May", "June", "July", "August",
             "September", "October", "November", "December"]

NAMES = {"pt_BR": (WEEKDAYS_PT, MONTHS_PT), "en_US": (WEEKDAYS_EN, MONTHS_EN)}


def day_label(date_col: str | Column, lang: str = "pt_BR") -> Column:
    """'<weekday>, <DD> <month> <YYYY>', e.g. 'Segunda-feira, 01 Janeiro 2024'
    (or 'Monday, 01 January 2024' with ``lang='en_US'``)."""
    d = F.col(date_col) if isinstance(date_col, str) else date_col
    weekdays, months = NAMES[lang]
    weekday = F.element_at(F.array(*[F.lit(w) for w in weekdays]), F.weekday(d) + 1)
    month = F.element_at(F.array(*[F.lit(m) for m in months]), F.month(d))
    return F.format_string("%s, %s %s %s", weekday, F.lpad(F.dayofmonth(d).cast("string"), 2, "0"),
                           month, F.lpad(F.year(d).cast("string"), 4, "0"))


def ntz_literal(value) -> Column:
    """A timestamp-without-time-zone literal from a datetime or ISO text.

    Going through text keeps the wall-clock value whatever the session or
    machine time zone is.
    """
    text = value if isinstance(value, str) else value.isoformat(" ")
    return F.lit(text).cast("timestamp_ntz")
