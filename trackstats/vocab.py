"""Vocabularies that reports default to. Results depend on them, so they are parameters."""

# The 19 genre families: a label whose last word is one of these belongs to that family.
GENRE_FAMILIES = (
    "blues", "classical", "country", "dance", "electronic", "folk", "hardcore", "hop", "house",
    "indie", "jazz", "metal", "pop", "punk", "r&b", "rap", "reggae", "rock", "trap",
)

# The 116 title stop words, alphabetically: English and Spanish function words plus release
# jargon. Matched exactly against normalised, lower-case words. The empty string is not one.
STOP_WORDS = tuple(
    """
    a about act album all an and ante aquel are as at audio aunque but by como con concert contra
    cual de desde durante edit el ella ellas ellos en entre ese eso este esto feat for ft group
    hacia hasta he her here his how i if in is it like live mas me menos mi more most music my no
    nosotros not now nuestro of official on op or our over para por porque que quien remix she si
    sin single some studio su than that the their them then there these they this those to track
    tras tu us we what when where which while who why with ya yes yo you your
    """.split()
)
