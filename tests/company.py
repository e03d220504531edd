"""Tables for a small company in which every plant makes every product. All names and factors are synthetic."""

from lotstar.schema import FACTS, NAME_RULES, PLANT_RULES, PLANTS, PRODUCTS
from tests.rows import fact_row

COMPANY_TABLES = {
    PLANTS: [
        (1, "Plant Elmsby", "Elmsby", "Norland", "Fells", "Boreas"),
        (2, "Plant Ashford", "Ashford", "Norland", "Low Vale", "Boreas"),
        (3, "Plant Öde", "Öde", "Sudmark", "Coast", "Notos"),
    ],
    PLANT_RULES: [("Plant Elmsby", 0.7, 1.3, 0.0), ("Plant Ashford", 1.25, 0.8, 0.9)],
    PRODUCTS: [
        (1, "FG-1", "Lemon Thins", "Biscuits", "Bakery", "Carton"),
        (2, "FG-2", "Ginger Thins", "Biscuits", "Bakery", "Carton"),
        (3, "FG-3", "Sea-Salt Toffee", "Toffees", "Confectionery", "Tin"),
        (4, "FG-4", "Butter Toffee", "Toffees", "Confectionery", "Pouch"),
        (5, "FG-5", "Rye Crackers", "Crackers", "Savoury", "Flow-Wrap"),
        (6, "FG-6", "Sesame Crackers", "Crackers", "Savoury", "Carton"),
        (7, "FG-7", "Fig Granola", "Granola", "Breakfast", "Pouch"),
        (8, "FG-8", "Maple Granola", "Granola", "Breakfast", "Jar"),
    ],
    NAME_RULES: [
        (1, "region", "equals", "the fells", "Fells"),
        (2, "region", "equals", "lowvale", "Low Vale"),
    ],
    FACTS: [
        fact_row(1, plant_id=plant, product_id=product)
        for plant in (1, 2, 3)
        for product in range(1, 9)
    ],
}
