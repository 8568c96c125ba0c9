"""Display literals of the mart: the values below must match the dashboard's Russian UI."""

# Label given to a missing region, client type or category after the joins ("undetermined").
UNKNOWN = "Не определено"

# Short display label of the unknown category.
UNKNOWN_SHORT = "Н/о"

# RFM segment names by score band: 3-4 churning, 5-7 dormant, 8-9 regular, 10-12 VIP.
SEGMENT_CHURNING = "Уходящие"
SEGMENT_DORMANT = "Спящие"
SEGMENT_REGULAR = "Постоянные"
SEGMENT_VIP = "VIP"

# Money unit suffixes: billions, millions, thousands of roubles, and plain roubles.
MONEY_BILLIONS = " млрд ₽"
MONEY_MILLIONS = " млн ₽"
MONEY_THOUSANDS = " тыс ₽"
MONEY_UNITS = " ₽"

# KPI card delta: rising and falling arrows, the "no comparison" dash, and the "vs previous period" suffix.
ARROW_UP = "▲"
ARROW_DOWN = "▼"
NO_DELTA = "—"
DELTA_SUFFIX = "% к пред. периоду"

# Cyrillic small letter o (U+043E); a typed digit zero in a label is read as this letter.
CYRILLIC_O = "о"
