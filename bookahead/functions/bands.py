"""Lead-time bands for histograms and price reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CLOSED = 999


def lead_band(lead: Column | str, closed: int = CLOSED) -> Column:
    """``closed`` for the marker, else one of the inclusive day ranges below."""
    lt = F.col(lead) if isinstance(lead, str) else lead
    return (
        F.when(lt == closed, F.lit("closed"))
        .when(lt < 0, F.lit("negative"))
        .when(lt <= 6, F.lit("0-6"))
        .when(lt <= 13, F.lit("7-13"))
        .when(lt <= 29, F.lit("14-29"))
        .when(lt <= 59, F.lit("30-59"))
        .when(lt <= 119, F.lit("60-119"))
        .when(lt <= 364, F.lit("120-364"))
        .otherwise(F.lit("365+"))
    )
