SELECT DISTINCT ON (menu_id) * EXCLUDE (loaded_at, row_no)
FROM accepted_menus
ORDER BY loaded_at DESC, row_no DESC
