"""Column expressions shared by the operators; all run inside the JVM."""

from creaseline.functions.numeric import (
    cumulative, damp_wicket, normalize_runs, round4, sampled_runs, uniform_from_key)
from creaseline.functions.outcomes import (
    RUN_VALUES, WICKET_KINDS, is_wicket_kind, prob_cols)
from creaseline.functions.text import clean_name, clean_optional_name
