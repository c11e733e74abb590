from panewise.cli import main

main()
