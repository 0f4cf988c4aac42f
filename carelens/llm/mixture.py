"""The token mixture that training text is sampled to."""

# Texts of no or another language share the 5 % that are left.
TARGETS = {
    "lang": {"en": 0.475, "de": 0.1615, "fr": 0.1615, "es": 0.152},
    "topic": {"licensing": 0.02, "contact": 0.08},
}
# A source that holds more than this part of all tokens is weighed down to it.
SOURCE_LIMIT = 0.10
# A text belongs to the first topic whose pattern it holds.
TOPICS = {
    "licensing": r"\b[Ll]icen[sc]ed?\b",
    "contact": r"\w@\w|\+\d",
}
# The part of all tokens that a sample takes.
SHARE = 0.5
