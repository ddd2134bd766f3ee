"""A1 notation for worksheet cells."""

import re
import string
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import char, concat_ws, floor, when

from rosterflow.functions.text import ColumnOrName, as_column

# Seven letters are enough for any 32-bit column number.
_MAX_COLUMN_LETTERS = 7


def a1_address(row_no: ColumnOrName, col_no: ColumnOrName) -> Column:
    """Format a cell address in A1 notation: the column letters (1 is A, 27 is AA) followed by the row number."""
    column_number = as_column(col_no)
    letters = []
    for position in reversed(range(_MAX_COLUMN_LETTERS)):
        min_column_number = sum(26**power for power in range(position + 1))
        letter = char(
            floor((column_number - min_column_number) / 26**position) % 26 + ord("A")
        )
        letters.append(when(column_number >= min_column_number, letter))
    return concat_ws("", *letters, as_column(row_no).cast("string"))


def _column_number(letters: str) -> int:
    digits = [string.ascii_uppercase.index(letter) + 1 for letter in reversed(letters)]
    return sum(digit * 26**position for position, digit in enumerate(digits))


@dataclass(frozen=True)
class CellRange:
    """A rectangular cell range with inclusive bounds."""

    first_row: int
    first_col: int
    last_row: int
    last_col: int

    def __post_init__(self) -> None:
        if not (
            1 <= self.first_row <= self.last_row
            and 1 <= self.first_col <= self.last_col
        ):
            raise ValueError(f"{self} holds no cell")

    @classmethod
    def parse(cls, text: str) -> "CellRange":
        """Parse a range such as ``B2:E20`` or a single cell such as ``B2``."""
        corners = [
            re.fullmatch("([A-Z]+)([0-9]+)", corner)
            for corner in text.upper().split(":", 1)
        ]
        if not all(corners):
            raise ValueError(f"{text!r} is not a range in A1 notation")
        first, last = corners[0], corners[-1]
        return cls(
            int(first[2]),
            _column_number(first[1]),
            int(last[2]),
            _column_number(last[1]),
        )
