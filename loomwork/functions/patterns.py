"""Regular expressions shared by the text jobs, in Java regex syntax.

Spark evaluates them in the JVM, so every character class is spelled out with
Unicode properties: ``\\w`` is ASCII-only in Java and would split accented
words.
"""

# A title word: a run of Unicode letters, Unicode digits, underscore or ASCII apostrophe.
WORD = r"[\p{L}\p{N}_']+"

# A token for the language vote: like WORD but without the apostrophe.
VOTE_TOKEN = r"[\p{L}\p{N}_]+"

# A French-style token: an elided article or pronoun with its apostrophe
# (straight or typographic), or a run of letters, digits and underscore.
FRENCH_TOKEN = r"(?i)(?:qu|[cdjlmnst])['’]|[\p{L}\p{N}_]+"

# Where a summary splits into sentences: a run of spaces right after . ! or ?
SENTENCE_BREAK = r"(?<=[.!?]) +"

# A term of a sentence: a word with inner hyphens, dots or apostrophes, or any
# single other character that is not white space.
TERM = r"[\p{L}\p{N}_]+(?:[-.'][\p{L}\p{N}_]+)*|[^\p{L}\p{N}_\s]"

# Runs of white space between the values of a dense matrix line.
MATRIX_SEPARATOR = r"[ \t]+"

# A product result line: '[i, k]', a tab, then the value.
CELL_LINE = r"^\[(\d+), (\d+)\]\t(.*)$"
