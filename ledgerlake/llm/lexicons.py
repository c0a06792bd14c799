"""Short word lists for English, German, French and Spanish text."""

# The most common articles, prepositions, conjunctions, pronouns and auxiliaries, grouped by language.
FUNCTION_WORDS = frozenset("""
    a an and are as at be but by each for from has have he her his how i if in is it its not of on or she that the
    their then there they this to was we were what when where which who why with you
    als auf das dem den der des die ein eine er es für im ist mit nicht sich sie und von zu
    au avec ce dans de du elle en est et il la le les ne par pas pour que qui sur un une
    al con del el las lo los no para por se su una y
    """.split())

# English third-person pronouns.
PRONOUNS = frozenset(
    "he him his himself she her hers herself they them their theirs themselves".split()
)

# Personal insults and abusive terms.
INSULTS = frozenset("""
    asshole bastard bitch clown cretin disgusting dumbass idiot idiots imbecile jerk loser losers moron morons
    pathetic scum scumbag slut stupid trash whore worthless
    """.split())

# Spelled-out numbers that appear in questions.
NUMBER_WORDS = frozenset("""
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen
    eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion dozen
    """.split())

# Singular unit names for length, mass, volume, time, currency and other quantities.
UNIT_NAMES = frozenset("""
    millimeter millimetre centimeter centimetre meter metre kilometer kilometre inch inches foot feet yard mile
    milligram gram kilogram ton tonne ounce pound
    milliliter millilitre liter litre cup pint quart gallon
    second minute hour day week month year
    cent dollar euro peso rupee yen
    percent degree volt watt joule newton calorie acre hectare
    """.split())

# Unit abbreviations and symbols, in the same category order as UNIT_NAMES.
UNIT_SIGNS = frozenset(
    "mm cm m km ft yd mg g kg oz lb lbs ml l sec min hr hrs $ € £ ¥ usd eur % ° mph kph".split()
)
