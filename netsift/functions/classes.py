"""Map raw labels and class probabilities to class codes and class names."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from netsift.functions.numbers import constant_array
from netsift.schema import CLASSES, class_columns

Taxonomy = Mapping[str, str]

# Space-separated raw labels for each traffic class.
_LABELS_BY_CLASS = {
    "DoS": "apache2 back land mailbomb neptune pod processtable smurf teardrop udpstorm",
    "Normal": "normal",
    "Probe": "ipsweep mscan nmap portsweep saint satan",
    "R2L": "ftp_write guess_passwd httptunnel imap multihop named phf sendmail snmpgetattack snmpguess spy "
    "warezclient warezmaster worm xlock xsnoop",
    "U2R": "buffer_overflow loadmodule perl ps rootkit sqlattack xterm",
}
DEFAULT_TAXONOMY: Taxonomy = {
    label: name for name, labels in _LABELS_BY_CLASS.items() for label in labels.split()
}


def label_to_class_code(label: Column, taxonomy: Taxonomy) -> Column:
    """Look up a raw label's class code by exact match. Return null if the label is not in the taxonomy."""
    unknown_classes = set(taxonomy.values()) - set(CLASSES)
    if unknown_classes:
        raise ValueError(
            f"the taxonomy names unknown classes: {', '.join(sorted(unknown_classes))}"
        )
    codes = constant_array(map(CLASSES.index, taxonomy.values()), "int")
    return F.try_element_at(
        F.map_from_arrays(constant_array(taxonomy, "string"), codes), label
    )


def class_name(code: Column | str, classes: Sequence[str] = CLASSES) -> Column:
    """Return the class name for a class code."""
    return F.get(constant_array(classes, "string"), code)


def class_count_aggregates(prefix: str = "n", code_col: str = "y") -> list[Column]:
    """Return one row-count aggregate per class, named ``n_dos`` to ``n_u2r`` by default."""
    return [
        F.count_if(F.col(code_col) == code).alias(name)
        for code, name in enumerate(class_columns(prefix))
    ]


def split_into_class_columns(array_col: str, prefix: str) -> list[Column]:
    """Split an array indexed by class code into one column per class, such as ``p_dos`` to ``p_u2r``."""
    return [
        F.get(array_col, code).alias(name)
        for code, name in enumerate(class_columns(prefix))
    ]


def argmax_class(probability_col: str = "probability") -> Column:
    """Return the zero-based index of the highest probability, breaking ties by lowest index."""
    return (F.array_position(probability_col, F.array_max(probability_col)) - 1).cast(
        "int"
    )


def argmax_with_tolerance(
    tolerance: float, probability_col: str = "probability"
) -> Column:
    """Return the lowest class code whose probability is within ``tolerance`` of the maximum."""
    threshold = F.array_max(probability_col) - tolerance
    return F.coalesce(
        *[
            F.when(F.get(probability_col, code) >= threshold, code)
            for code in range(len(CLASSES))
        ]
    )
