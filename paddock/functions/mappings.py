"""Fixed lookup values of the racing warehouse: spellings, continents, nationalities."""

from __future__ import annotations

# Country spellings merged into one standard name.
COUNTRY_ALIASES = {"United States": "USA"}

# Continent of a circuit's standard country; every country not listed is in Europe.
CONTINENT_BY_COUNTRY = {
    "Argentina": "South America", "Brazil": "South America",
    "Mexico": "North America", "USA": "North America", "Canada": "North America",
    "Australia": "Oceania",
    "Bahrain": "Asia", "China": "Asia", "India": "Asia", "Japan": "Asia", "Korea": "Asia",
    "Malaysia": "Asia", "Qatar": "Asia", "Saudi Arabia": "Asia", "Singapore": "Asia",
    "UAE": "Asia", "Azerbaijan": "Asia",
    "Morocco": "Africa", "South Africa": "Africa",
}
DEFAULT_CONTINENT = "Europe"
CONTINENTS = ("Europe", "Asia", "North America", "South America", "Oceania", "Africa")

# Country of a driver's nationality, spelled as circuit countries are, for home-race checks.
COUNTRY_BY_NATIONALITY = {
    "American": "USA", "American-Italian": "USA",
    "Argentine": "Argentina", "Argentine-Italian": "Argentina", "Argentinian": "Argentina",
    "Australian": "Australia", "Austrian": "Austria", "Belgian": "Belgium",
    "Brazilian": "Brazil", "British": "UK", "Canadian": "Canada", "Chilean": "Chile",
    "Chinese": "China", "Colombian": "Colombia", "Czech": "Czech Republic",
    "Danish": "Denmark", "Dutch": "Netherlands", "East German": "Germany",
    "Finnish": "Finland", "French": "France", "German": "Germany",
    "Hong Kong": "Hong Kong", "Hungarian": "Hungary", "Indian": "India",
    "Indonesian": "Indonesia", "Irish": "Ireland", "Italian": "Italy", "Japanese": "Japan",
    "Liechtensteiner": "Liechtenstein", "Malaysian": "Malaysia", "Mexican": "Mexico",
    "Monegasque": "Monaco", "New Zealander": "New Zealand", "Polish": "Poland",
    "Portuguese": "Portugal", "Rhodesian": "Rhodesia", "Russian": "Russia",
    "South African": "South Africa", "Spanish": "Spain", "Swedish": "Sweden",
    "Swiss": "Switzerland", "Thai": "Thailand", "Uruguayan": "Uruguay",
    "Venezuelan": "Venezuela",
}

UNKNOWN = "Unknown"
