"""Source system code values. Comparisons are case- and whitespace-sensitive."""

# Property classes on the tax roll.
RESIDENTIAL_CLASS_PREFIX = "2"
BARE_LAND_CLASS = "1-00"
CONDOMINIUM_CLASS = "2-99"

# Identifies a company or trust in an upper-cased taxpayer name. Also matches inside longer words.
CORPORATE_NAME_PATTERN = "LLC|INC|CORP|TRUST"

# Permit types.
DEMOLITION = "PERMIT - WRECKING/DEMOLITION"
NEW_CONSTRUCTION = "PERMIT - NEW CONSTRUCTION"

# Deed types for non-market transfers.
NON_MARKET_DEEDS = ("Quit Claim Deed", "Executor Deed", "Beneficial interest")

# Violation and tax sale statuses.
OPEN_VIOLATION = "OPEN"
FORFEITED = "Forfeited"
